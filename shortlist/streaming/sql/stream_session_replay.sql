SELECT * FROM session_replay_dataset
