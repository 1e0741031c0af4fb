-- uses: judged_records
SELECT * FROM judged_records WHERE feed = 'batch' AND reason IS NULL
