WITH lines AS (
  SELECT *, generate_subscripts(records, 1)::INT AS row_no, unnest(records) AS fields
  FROM {{review_files}}
  WHERE label_column || intensity_column || role_column IS NOT NULL
)
SELECT file_path, row_no,
       try_cast(regexp_extract(fields[list_position(header, 'job_id')], '^([0-9]{1,18})(\.0)?$', 1)
                AS BIGINT) AS job_id,
       label_column,
       coalesce(fields[list_position(header, label_column)], '') AS label,
       coalesce(fields[list_position(header, intensity_column)], '') AS intensity,
       coalesce(fields[list_position(header, role_column)], '') AS role,
       coalesce(fields[list_position(header, notes_column)], '') AS notes
FROM lines
