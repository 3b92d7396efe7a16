-- Publication rows whose filled date reads as a real date.
SELECT id, publication_date FROM (
  SELECT id, CASE WHEN f ~ '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$' AND substr(f, 1, 4) <> '0000' THEN CAST(try_strptime(f, '%Y-%m-%d') AS DATE) END AS publication_date
  FROM (SELECT id, CASE WHEN publication_date IS NULL THEN NULL
            WHEN len(string_split(publication_date, '-')) = 1 THEN publication_date || printf('-%02d-%02d', 1 + h % 12, 1 + (h // 12) % 28)
            WHEN len(string_split(publication_date, '-')) = 2 THEN publication_date || printf('-%02d', 1 + (h // 12) % 28)
            ELSE publication_date END AS f FROM (SELECT *, CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) AS h FROM publications) p) x) y
WHERE publication_date IS NOT NULL
