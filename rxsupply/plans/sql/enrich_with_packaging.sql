SELECT * FROM notebook_join
