"""Multi-step workflows: jobs and their audit records, SQL scripts and resumable copies."""
