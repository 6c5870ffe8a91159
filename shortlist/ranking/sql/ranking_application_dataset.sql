SELECT * EXCLUDE (phase) FROM phase_features WHERE phase = 'application'
