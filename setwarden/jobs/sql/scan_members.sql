FROM members SEMI JOIN bucket_picks USING (env, bucket_id)
