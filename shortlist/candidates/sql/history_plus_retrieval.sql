SELECT user_id, predictions FROM phase_blends WHERE phase = 'application'
