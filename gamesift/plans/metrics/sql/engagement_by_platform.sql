SELECT * EXCLUDE (is_overall) FROM {{engagement_figures}} WHERE NOT is_overall
