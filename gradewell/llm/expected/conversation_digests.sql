-- What reading a formatted conversation back must give, worked out from its turns without any template.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS content,
           if(speaker = 'assistant', content, '') AS trained
    FROM conversations
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(speaker || chr(10) || content || chr(10), '' ORDER BY turn, speaker, content)) AS turns_sha256,
       sum(length(trained))::BIGINT AS loss_chars,
       sha256(string_agg(trained, '' ORDER BY turn, speaker, content)) AS loss_sha256
FROM turns
GROUP BY conv_id
