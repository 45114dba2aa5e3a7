SELECT * EXCLUDE (is_overall, first_platform) FROM {{engagement_figures}} WHERE is_overall
