"""Session log processing: loading, targets, action sequences, interaction tables and profiling."""
