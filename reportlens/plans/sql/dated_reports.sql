SELECT * FROM dated
