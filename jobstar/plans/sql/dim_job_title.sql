SELECT JobTitle_Key, job_title FROM dim_job_title
