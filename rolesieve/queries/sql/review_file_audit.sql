SELECT file_path, label_column || intensity_column || role_column IS NOT NULL AS accepted, error,
       CASE WHEN error IS NULL THEN concat_ws(', ', if(label_column IS NULL, 'label', NULL),
                                              if(intensity_column IS NULL, 'intensity', NULL),
                                              if(role_column IS NULL, 'role', NULL)) END AS missing,
       len(records) AS n_rows, label_column, intensity_column, role_column, notes_column
FROM {{review_files}}
