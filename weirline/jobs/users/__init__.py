"""Jobs that transfer user records between a relational table and a message topic."""
