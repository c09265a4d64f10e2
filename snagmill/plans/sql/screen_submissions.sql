-- uses: judged_posts
SELECT request_id, verdict FROM judged_posts
