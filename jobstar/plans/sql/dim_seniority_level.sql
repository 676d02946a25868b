SELECT SeniorityLevel_Key, seniority_level FROM dim_seniority_level
