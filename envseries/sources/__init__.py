"""Reading landed replies and stored tables, staging and partitioned writes."""
