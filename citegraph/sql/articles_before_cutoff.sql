-- Articles whose earliest possible date lies strictly before 2015-01-01.
WITH info AS (
  SELECT id, publication_date,
         CASE WHEN ymd ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND substr(ymd, 1, 4) <> '0000'
              THEN CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE) END AS min_date
  FROM (SELECT *, substr(publication_date, 1, 4) || '-'
              || CASE WHEN length(publication_date) >= 7 THEN substr(publication_date, 6, 2) ELSE '01' END || '-'
              || CASE WHEN length(publication_date) >= 10 THEN substr(publication_date, 9, 2) ELSE '01' END AS ymd
        FROM publications WHERE publication_type = 'article') p)
SELECT id, publication_date, min_date AS _min_date FROM info WHERE min_date < DATE '2015-01-01'
