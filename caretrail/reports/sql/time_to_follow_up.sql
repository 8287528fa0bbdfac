SELECT * FROM follow_up_gaps
