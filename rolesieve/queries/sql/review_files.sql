SELECT file_path, error, header, records,
       [c FOR c IN [p || '_label' FOR p IN passes] IF c IN header][1] AS label_column,
       [c FOR c IN [p || '_intensity' FOR p IN passes] IF c IN header][1] AS intensity_column,
       [c FOR c IN [p || '_role' FOR p IN passes] IF c IN header][1] AS role_column,
       [c FOR c IN note_names IF c IN header][1] AS notes_column
FROM {{parsed_files}},
     (SELECT ['agent_loop_final', 'agent_qc_final', 'final', 'qc_final'] AS passes,
             ['qc_decision_reason', 'agent_qc_notes', 'agent_loop_notes', 'qc_notes',
              'agent_qc_final_notes'] AS note_names)
WHERE regexp_full_match(file_path, 'review/[^/]*\.csv')
