-- Dated publication rows with the seeded completion of their partial date.
SELECT id, publication_date, CASE WHEN publication_date IS NULL THEN NULL
            WHEN len(string_split(publication_date, '-')) = 1 THEN publication_date || printf('-%02d-%02d', 1 + h % 12, 1 + (h // 12) % 28)
            WHEN len(string_split(publication_date, '-')) = 2 THEN publication_date || printf('-%02d', 1 + (h // 12) % 28)
            ELSE publication_date END AS filled_date
FROM (SELECT *, CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) AS h FROM publications WHERE publication_date IS NOT NULL) p
