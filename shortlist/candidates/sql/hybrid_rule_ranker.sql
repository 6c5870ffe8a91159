SELECT user_id, predictions FROM phase_gradings WHERE phase = 'application'
