WITH turns AS (
    SELECT DISTINCT
        conv_id,
        turn,
        replace(coalesce(lower(trim(role)), 'unknown'), '<|im_', '< |im_') AS speaker,
        '<|im_start|>' || speaker || chr(10) || replace(coalesce(text, ''), '<|im_', '< |im_')
            || '<|im_end|>' || chr(10) AS rendered
    FROM conversations
),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, md5(rendered)) AS place
    FROM turns
),
wholes AS (
    SELECT conv_id, string_agg(rendered, '' ORDER BY place) AS whole FROM placed GROUP BY conv_id
),
-- In sorted order, whatever continues or repeats a conversation follows it directly.
maximal AS (
    SELECT conv_id FROM wholes
    WINDOW sorted AS (ORDER BY whole, conv_id DESC NULLS FIRST)
    QUALIFY NOT starts_with(lead(whole, 1, '') OVER sorted, whole)
),
kept AS (
    SELECT
        placed.*,
        (place - 1) // 1024 AS part,
        sum(length(rendered)) OVER (PARTITION BY placed.conv_id, part ORDER BY place) AS reached
    FROM placed JOIN maximal ON placed.conv_id IS NOT DISTINCT FROM maximal.conv_id
)
SELECT
    conv_id,
    part,
    count(*) AS n_turns,
    string_agg(rendered, '' ORDER BY place) AS text,
    coalesce(list({
        'start': (reached - length(rendered) + length('<|im_start|>assistant') + 1)::INTEGER,
        'end': (reached - 1)::INTEGER
    } ORDER BY place) FILTER (speaker = 'assistant'), []) AS assistant_spans
FROM kept
GROUP BY conv_id, part
