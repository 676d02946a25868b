SELECT Geo_Key, country, region FROM dim_geography
