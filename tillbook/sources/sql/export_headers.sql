-- The names in each file's header, as written and normalized.
SELECT
    file_id,
    coalesce(fields, []) AS raw_names,
    list_transform(coalesce(fields, []), lambda name: regexp_replace(lower(name), '[ -]', '_', 'g')) AS names
FROM ${export_lines}
WHERE is_header
