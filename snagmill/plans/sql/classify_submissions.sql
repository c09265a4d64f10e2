-- uses: live_predictions
SELECT id::bigint AS request_id, prediction AS predicted_category, confidence FROM live_predictions WHERE kind = 'post'
