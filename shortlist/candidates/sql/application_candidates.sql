SELECT * EXCLUDE (phase) FROM phase_candidates WHERE phase = 'application'
