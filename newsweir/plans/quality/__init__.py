"""Data quality audits of the feed and the store: accepted records, rejected records and data lost during loads."""
