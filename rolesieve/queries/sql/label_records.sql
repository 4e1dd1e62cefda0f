WITH lines AS (
  SELECT file_path[10:] AS source_batch_file, generate_subscripts(records, 1)::INT AS row_no,
         unnest(records) AS fields, header, modified_at
  FROM {{parsed_files}}
  WHERE regexp_full_match(file_path, 'returned/[^/]*\.csv')
)
SELECT source_batch_file, row_no,
       try_cast(regexp_extract(fields[list_position(header, 'job_id')], '^([0-9]{1,18})(\.0)?$', 1)
                AS BIGINT) AS job_id,
       nullif(fields[list_position(header, 'agent_row_id')], '') AS agent_row_id,
       nullif(fields[list_position(header, 'title_for_agent')], '') AS title_for_agent,
       nullif(fields[list_position(header, 'ai_manual_label')], '') AS ai_manual_label,
       nullif(fields[list_position(header, 'ai_role')], '') AS ai_role,
       try_cast(regexp_extract(fields[list_position(header, 'ai_confidence')],
                               '^[0-9]+(\.[0-9]+)?$')
                AS DOUBLE) AS ai_confidence,
       nullif(fields[list_position(header, 'ai_notes')], '') AS ai_notes,
       modified_at
FROM lines
