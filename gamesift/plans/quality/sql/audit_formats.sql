SELECT * EXCLUDE (audit) FROM {{explicit_audits}} WHERE audit = 'formats'
