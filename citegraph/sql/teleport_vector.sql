-- Teleport weights checked against the graph's vertices, with normalised shares.
WITH info AS (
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
  WHERE b.min_date < a.min_date), v AS (SELECT source AS id FROM e UNION SELECT target FROM e),
t AS (
  SELECT w.id, w.weight, v.id IS NOT NULL AS is_vertex,
         coalesce(v.id IS NOT NULL AND w.weight > 0, false) AS usable
  FROM teleport_weights w LEFT JOIN v ON w.id = v.id)
SELECT id, weight, is_vertex, usable,
       CASE WHEN usable THEN weight / (SELECT sum(weight) FROM t WHERE usable) END AS share
FROM t
