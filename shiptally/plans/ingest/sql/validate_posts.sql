-- uses: judged_posts
SELECT post_id, endpoint, verdict, variables FROM judged_posts
