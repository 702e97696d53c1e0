WITH presets(precedence, preset, preset_format, phrases) AS (
    VALUES
        (1, 'Parties', 'bulleted_list', 'party|parties'),
        (2, 'Governing Law', 'text', 'governing law|jurisdiction'),
        (3, 'Effective Date', 'date', 'effective date'),
        (4, 'Term', 'text', 'term|duration'),
        (5, 'Termination', 'text', 'terminate|termination|terminating'),
        (6, 'Change of Control', 'text', 'change of control'),
        (7, 'Confidentiality', 'text', 'confidential|confidentiality|nondisclosure|non-disclosure'),
        (8, 'Assignment', 'yes_no', 'assign|assignment|assignability'),
        (9, 'Payment & Fees', 'text', 'payment|fee|fees'),
        (10, 'Amendment', 'text', 'amendment|variation'),
        (11, 'Indemnity', 'text', 'indemnity|indemnities|indemnification'),
        (12, 'Warranties', 'text', 'warranty|warranties|warranting|representation|representations'),
        (13, 'Force Majeure', 'yes_no', 'force majeure')
)
SELECT review_id, column_index,
    arg_min(preset, precedence) AS preset,
    arg_min(preset_format, precedence) AS preset_format
FROM review_columns
LEFT JOIN presets ON regexp_matches(lower(regexp_replace(name, '[^ -~]', '?', 'g')), '\b(' || phrases || ')\b')
GROUP BY ALL
