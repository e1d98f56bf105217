-- The column `time_text` as an instant; null unless it is a valid ISO 8601 date and time.
CASE WHEN regexp_full_match(
         time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d(:?\d\d)?)?')
     THEN TRY_CAST(regexp_replace(time_text, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) END
