SELECT * FROM activity
