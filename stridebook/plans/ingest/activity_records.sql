SELECT * EXCLUDE (fetched_at) FROM sighted_activities
