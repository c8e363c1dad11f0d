SELECT * EXCLUDE (fetched_at) FROM collected
