SELECT Industry_Key, industry FROM dim_industry
