-- Longest directed path (in edges) starting at each vertex of the pruned graph.
WITH RECURSIVE info AS (
  SELECT id, publication_date,
         CASE WHEN ymd ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND substr(ymd, 1, 4) <> '0000'
              THEN CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE) END AS min_date
  FROM (SELECT *, substr(publication_date, 1, 4) || '-'
              || CASE WHEN length(publication_date) >= 7 THEN substr(publication_date, 6, 2) ELSE '01' END || '-'
              || CASE WHEN length(publication_date) >= 10 THEN substr(publication_date, 9, 2) ELSE '01' END AS ymd
        FROM publications WHERE publication_type = 'article') p), e AS (
  SELECT CAST(regexp_replace(c.pub_id, '^pub\.', '') AS BIGINT) AS source,
         CAST(regexp_replace(c.cited_id, '^pub\.', '') AS BIGINT) AS target
  FROM citations c JOIN info a ON c.pub_id = a.id JOIN info b ON c.cited_id = b.id
  WHERE b.min_date < a.min_date),
pairs AS (SELECT DISTINCT source, target FROM e),
nodes AS (SELECT source AS id FROM pairs UNION SELECT target FROM pairs),
reach(id, d) AS (
  SELECT id, 0 FROM nodes WHERE id NOT IN (SELECT source FROM pairs)
  UNION
  SELECT p.source, r.d + 1 FROM reach r JOIN pairs p ON p.target = r.id)
SELECT id, CAST(max(d) AS BIGINT) AS depth FROM reach GROUP BY id
