SELECT Company_Key, company_name, company_group FROM dim_company
