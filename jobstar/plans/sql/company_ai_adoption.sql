SELECT f.Company_Key, any_value(c.company_name) AS company_name, any_value(c.company_group) AS company_group, count(*) AS postings,
       count(*) FILTER (WHERE ai_mentioned = 1) / count(*) AS mention_share,
       count(*) FILTER (WHERE 1 IN (skill_llms, skill_mlops, skill_nlp, skill_computer_vision, skill_deep_learning,
                                    skill_generative_ai, skill_machine_learning, skill_reinforcement_learning)) / count(*) AS ai_skill_share,
       min(posting_year) AS first_year, max(posting_year) AS last_year
FROM fact f JOIN dim_company c USING (Company_Key) GROUP BY f.Company_Key
