-- uses: score_history
SELECT * FROM score_history
