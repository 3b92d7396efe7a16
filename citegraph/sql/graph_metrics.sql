-- PageRank and degrees of every vertex of the pruned article graph.
-- PageRank is the normalised walk series, equal to the power-iteration fixed point
-- on an acyclic graph.
WITH RECURSIVE
info AS MATERIALIZED (
  SELECT id, publication_date AS s,
         CASE WHEN ymd ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND substr(ymd, 1, 4) <> '0000'
              THEN CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE) END AS min_date
  FROM (SELECT *, substr(publication_date, 1, 4) || '-'
              || CASE WHEN length(publication_date) >= 7 THEN substr(publication_date, 6, 2) ELSE '01' END || '-'
              || CASE WHEN length(publication_date) >= 10 THEN substr(publication_date, 9, 2) ELSE '01' END AS ymd
        FROM publications WHERE publication_type = 'article') p),
e AS MATERIALIZED (
  SELECT CAST(regexp_replace(c.pub_id, '^pub\.', '') AS BIGINT) AS source,
         CAST(regexp_replace(c.cited_id, '^pub\.', '') AS BIGINT) AS target
  FROM citations c JOIN info a ON c.pub_id = a.id JOIN info b ON c.cited_id = b.id
  WHERE b.min_date < a.min_date),
v AS MATERIALIZED (
  SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
  FROM (SELECT source AS id, 0 AS i, 1 AS o FROM e UNION ALL SELECT target, 1, 0 FROM e) GROUP BY id),
walk(id, m) AS (
  SELECT id, CAST(1 AS DOUBLE) FROM v
  UNION ALL
  SELECT e.target, sum(0.5 * w.m / v.out_degree)
  FROM walk w JOIN e ON e.source = w.id JOIN v ON v.id = w.id GROUP BY e.target),
pr AS MATERIALIZED (
  SELECT id, sum(m) / sum(sum(m)) OVER () AS pagerank FROM walk GROUP BY id),
filled AS (
  SELECT CAST(regexp_replace(id, '^pub\.', '') AS BIGINT) AS id,
         CASE WHEN f ~ '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$' AND substr(f, 1, 4) <> '0000'
              THEN CAST(try_strptime(f, '%Y-%m-%d') AS DATE) END AS publication_date, min_date AS _min_date
  FROM (SELECT id, min_date, CASE len(string_split(s, '-'))
                     WHEN 1 THEN s || printf('-%02d-%02d', 1 + h % 12, 1 + (h // 12) % 28)
                     WHEN 2 THEN s || printf('-%02d', 1 + (h // 12) % 28)
                     ELSE s END AS f
        FROM (SELECT *, CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) AS h FROM info) i) x),
scored AS MATERIALIZED (
  SELECT * FROM pr JOIN v USING (id) JOIN filled USING (id) WHERE publication_date IS NOT NULL)
SELECT id, pagerank, in_degree, out_degree FROM pr JOIN v USING (id)
