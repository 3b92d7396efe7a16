-- Edge rows per lag in calendar years between citing and cited earliest dates.
WITH info AS (
  SELECT id, publication_date,
         CASE WHEN ymd ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND substr(ymd, 1, 4) <> '0000'
              THEN CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE) END AS min_date
  FROM (SELECT *, substr(publication_date, 1, 4) || '-'
              || CASE WHEN length(publication_date) >= 7 THEN substr(publication_date, 6, 2) ELSE '01' END || '-'
              || CASE WHEN length(publication_date) >= 10 THEN substr(publication_date, 9, 2) ELSE '01' END AS ymd
        FROM publications WHERE publication_type = 'article') p)
SELECT CAST(year(a.min_date) - year(b.min_date) AS INTEGER) AS lag_years, count(*) AS edges
FROM citations c JOIN info a ON c.pub_id = a.id JOIN info b ON c.cited_id = b.id
WHERE b.min_date < a.min_date
GROUP BY 1
