SELECT * EXCLUDE (phase) FROM phase_evidence WHERE phase = 'application'
