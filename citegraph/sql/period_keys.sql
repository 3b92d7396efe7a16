-- Year, quarter and month keys of each prepared publication.
WITH info AS (
  SELECT id, publication_date,
         CASE WHEN ymd ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND substr(ymd, 1, 4) <> '0000'
              THEN CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE) END AS min_date
  FROM (SELECT *, substr(publication_date, 1, 4) || '-'
              || CASE WHEN length(publication_date) >= 7 THEN substr(publication_date, 6, 2) ELSE '01' END || '-'
              || CASE WHEN length(publication_date) >= 10 THEN substr(publication_date, 9, 2) ELSE '01' END AS ymd
        FROM publications WHERE publication_type = 'article') p), prepared AS (
  SELECT CAST(regexp_replace(id, '^pub\.', '') AS BIGINT) AS id, publication_date FROM (
    SELECT id, CASE WHEN f ~ '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$' AND substr(f, 1, 4) <> '0000' THEN CAST(try_strptime(f, '%Y-%m-%d') AS DATE) END AS publication_date
    FROM (SELECT id, CASE WHEN publication_date IS NULL THEN NULL
            WHEN len(string_split(publication_date, '-')) = 1 THEN publication_date || printf('-%02d-%02d', 1 + h % 12, 1 + (h // 12) % 28)
            WHEN len(string_split(publication_date, '-')) = 2 THEN publication_date || printf('-%02d', 1 + (h // 12) % 28)
            ELSE publication_date END AS f FROM (SELECT *, CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) AS h FROM info) i) x) y
  WHERE publication_date IS NOT NULL)
SELECT id, publication_date, lpad(CAST(year(publication_date) AS VARCHAR), 4, '0') AS year,
       lpad(CAST(year(publication_date) AS VARCHAR), 4, '0') || '-' || CAST(quarter(publication_date) AS VARCHAR) AS quarter,
       lpad(CAST(year(publication_date) AS VARCHAR), 4, '0') || '-' || lpad(CAST(month(publication_date) AS VARCHAR), 2, '0') AS month
FROM prepared
