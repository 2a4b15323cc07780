-- Each non-null address header of `mail` with the list of its addresses, empty if it is invalid.
WITH headers AS (
    UNPIVOT (SELECT msg_id, COLUMNS('^raw_(from|to|cc|bcc|delivered_to|reply_to)') FROM mail)
    ON COLUMNS('^raw_') INTO NAME header VALUE raw_value
), unquoted AS (
    SELECT *, regexp_replace(raw_value, '"([^"\\]|\\.)*"', '[name]', 'gs') AS text FROM headers
), uncommented AS (
    SELECT * REPLACE (
        text.regexp_replace('\([^()]*\)', ' ', 'g')
            .regexp_replace('\([^()]*\)', ' ', 'g')
            .regexp_replace('\([^()]*\)', ' ', 'g') AS text
    )
    FROM unquoted
), pieces AS (
    SELECT *, [
        regexp_replace(
            regexp_replace(piece, '^[^<>():;"]*<([^<>]*)>[\s\v]*$', '\1'),
            '^[\s\v]+|[\s\v]+$', '', 'g'
        )
        FOR piece IN string_split(text, ',')
    ] AS candidates
    FROM uncommented
)
SELECT
    msg_id,
    header[5:] AS header,
    raw_value,
    CASE
        WHEN list_bool_and([
            regexp_full_match(c, '[[:alnum:].!#$%&’*+/=?^_`{|}~-]+@[[:alnum:]-]+(\.[[:alnum:]-]+)*')
            FOR c IN candidates
        ]) THEN [lower(c) FOR c IN candidates]
        ELSE []
    END AS addresses
FROM pieces
