-- Position, type and non-null count of every raw column.
WITH cols(position, column_name, data_type) AS (VALUES (1,'report_id','bigint'),(2,'ingested_at','timestamp_ntz'),(3,'report_type','string'),(4,'report_class','string'),(5,'year','string'),(6,'season','string'),(7,'month','string'),(8,'state','string'),(9,'county','string'),(10,'nearest_town','string'),(11,'nearest_road','string'),(12,'submitted_date','string'),(13,'date_text','string'),(14,'author','string'),(15,'media_source','string'),(16,'source_url','string'),(17,'media_issue','string'),(18,'observed_1','string'),(19,'a_g_references','string'),(20,'title','string'),(21,'observed','string'),(22,'also_noticed','string'),(23,'other_witnesses','string'),(24,'other_stories','string'),(25,'time_and_conditions','string'),(26,'environment','string'),(27,'location_details','string'),(28,'follow_up','string')),
counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM sighting_reports) ON COLUMNS(*) INTO NAME column_name VALUE n)
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type, CAST(n.n AS BIGINT) AS n_non_null
FROM cols c JOIN counts n USING (column_name)
