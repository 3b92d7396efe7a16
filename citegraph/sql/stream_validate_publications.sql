-- Publication rows with row-local issues (no repeated-id check), issues in fixed order.
WITH p AS (
  SELECT id, publication_date, publication_type, false AS repeated,
         CASE WHEN starts_with(id, 'pub.') THEN substr(id, 5) ELSE id END AS stripped,
         CASE WHEN ymd ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND substr(ymd, 1, 4) <> '0000' THEN CAST(try_strptime(ymd, '%Y-%m-%d') AS DATE) END AS min_date,
         CASE WHEN f ~ '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$' AND substr(f, 1, 4) <> '0000' THEN CAST(try_strptime(f, '%Y-%m-%d') AS DATE) END AS parsed
  FROM (SELECT *, substr(publication_date, 1, 4) || '-' || CASE WHEN length(publication_date) >= 7 THEN substr(publication_date, 6, 2) ELSE '01' END || '-' || CASE WHEN length(publication_date) >= 10 THEN substr(publication_date, 9, 2) ELSE '01' END AS ymd,
               CASE WHEN publication_date IS NULL THEN NULL
            WHEN len(string_split(publication_date, '-')) = 1 THEN publication_date || printf('-%02d-%02d', 1 + h % 12, 1 + (h // 12) % 28)
            WHEN len(string_split(publication_date, '-')) = 2 THEN publication_date || printf('-%02d', 1 + (h // 12) % 28)
            ELSE publication_date END AS f
        FROM (SELECT *, CAST('0x' || substr(md5('42:' || id), 1, 8) AS BIGINT) AS h FROM publications) p0) p1),
q AS (
  SELECT id, publication_date, publication_type,
         list_filter([
        CASE WHEN NOT coalesce(stripped ~ '^[0-9]{1,19}$' AND TRY_CAST(stripped AS BIGINT) IS NOT NULL, false) THEN 'bad_id' END,
        CASE WHEN publication_date IS NULL THEN 'no_date' END,
        CASE WHEN publication_date IS NOT NULL AND min_date IS NULL THEN 'no_min_date' END,
        CASE WHEN publication_date IS NOT NULL AND parsed IS NULL THEN 'unreadable_date' END,
        CASE WHEN publication_type <> 'article' AND lower(regexp_replace(publication_type, '^\s+|\s+$', '', 'g')) = 'article' THEN 'type_variant' END], lambda x: x IS NOT NULL) AS issues
  FROM p)
SELECT id, publication_date, publication_type, issues FROM q WHERE len(issues) > 0
