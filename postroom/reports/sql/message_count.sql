SELECT count(*) AS num_emails FROM emails
