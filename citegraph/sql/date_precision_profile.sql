-- Rows per (type, date form), with those giving a minimum date and those that read.
SELECT publication_type, form, count(*) AS n_rows, count(min_date) AS with_min_date, count(parsed) AS readable
FROM (
  SELECT publication_type,
         CASE WHEN publication_date IS NULL THEN 'null'
              WHEN publication_date ~ '^[0-9]{4}$' THEN 'year'
              WHEN publication_date ~ '^[0-9]{4}-[0-9]{2}$' THEN 'month'
              WHEN publication_date ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN 'day'
              ELSE 'other' END AS form,
         CASE WHEN ymd ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND substr(ymd, 1, 4) <> '0000' THEN CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE) END AS min_date,
         CASE WHEN f ~ '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$' AND substr(f, 1, 4) <> '0000' THEN CAST(try_strptime(f, '%Y-%m-%d') AS DATE) END AS parsed
  FROM (SELECT *, substr(publication_date, 1, 4) || '-' || CASE WHEN length(publication_date) >= 7 THEN substr(publication_date, 6, 2) ELSE '01' END || '-' || CASE WHEN length(publication_date) >= 10 THEN substr(publication_date, 9, 2) ELSE '01' END AS ymd, CASE WHEN publication_date IS NULL THEN NULL
            WHEN len(string_split(publication_date, '-')) = 1 THEN publication_date || printf('-%02d-%02d', 1 + h % 12, 1 + (h // 12) % 28)
            WHEN len(string_split(publication_date, '-')) = 2 THEN publication_date || printf('-%02d', 1 + (h // 12) % 28)
            ELSE publication_date END AS f FROM (SELECT *, CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) AS h FROM publications) p0) p) x
GROUP BY publication_type, form
