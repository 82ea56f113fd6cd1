WITH board AS (
    SELECT *, if(avg_qa_score >= 90, 'green', if(avg_qa_score >= 85, 'yellow', 'red')) AS score_band
    FROM ${agent_leaderboard}
)
SELECT 'top' AS list_name, * FROM board WHERE global_rank <= 10
UNION ALL
SELECT 'bottom', * FROM board WHERE global_rank > (SELECT count(*) - 10 FROM board)
