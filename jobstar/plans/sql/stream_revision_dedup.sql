SELECT DISTINCT ON (revision_id) * FROM posting_revisions
