-- Every citation row with the first reason that applies and its edge count.
WITH info AS (
  SELECT id, publication_date,
         CASE WHEN ymd ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND substr(ymd, 1, 4) <> '0000'
              THEN CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE) END AS min_date
  FROM (SELECT *, substr(publication_date, 1, 4) || '-'
              || CASE WHEN length(publication_date) >= 7 THEN substr(publication_date, 6, 2) ELSE '01' END || '-'
              || CASE WHEN length(publication_date) >= 10 THEN substr(publication_date, 9, 2) ELSE '01' END AS ymd
        FROM publications WHERE publication_type = 'article') p),
ids AS (SELECT id, count(*) AS n_rows, count(min_date) AS n_dated FROM info GROUP BY id),
pairs AS (
  SELECT c.pub_id, c.cited_id, count(*) AS edges
  FROM (SELECT DISTINCT pub_id, cited_id FROM citations) c
  JOIN info a ON c.pub_id = a.id JOIN info b ON c.cited_id = b.id
  WHERE b.min_date < a.min_date GROUP BY 1, 2)
SELECT c.pub_id, c.cited_id, c.loaded_at,
       CASE WHEN c.pub_id IS NULL OR c.cited_id IS NULL THEN 'null_end'
            WHEN a.id IS NULL THEN 'unknown_citing'
            WHEN b.id IS NULL THEN 'unknown_cited'
            WHEN a.n_dated = 0 THEN 'undated_citing'
            WHEN b.n_dated = 0 THEN 'undated_cited'
            WHEN c.pub_id = c.cited_id THEN 'self'
            WHEN p.edges IS NULL THEN 'not_earlier'
            ELSE 'kept' END AS reason,
       CAST(coalesce(p.edges, 0) AS BIGINT) AS edges
FROM citations c
LEFT JOIN ids a ON c.pub_id = a.id
LEFT JOIN ids b ON c.cited_id = b.id
LEFT JOIN pairs p ON c.pub_id = p.pub_id AND c.cited_id = p.cited_id
