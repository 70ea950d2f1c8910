-- A lambda from time text to its instant, or to null.
lambda raw: CASE WHEN regexp_full_match(
        raw, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)? *')
        AND NOT starts_with(trim(raw), '0000')
    THEN TRY_CAST(trim(raw) || CASE
        WHEN length(trim(raw)) = 10 THEN 'T00:00:00Z'
        WHEN regexp_matches(trim(raw), '(Z|[+-]\d\d:\d\d)$') THEN ''
        ELSE 'Z' END AS TIMESTAMPTZ) END
