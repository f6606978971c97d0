-- uses: epic_work
SELECT epic_name, status_detail, sum(size) AS points FROM epic_work WHERE in_progress GROUP BY ALL
