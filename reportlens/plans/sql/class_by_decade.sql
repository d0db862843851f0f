SELECT decade, report_class, count(*) AS n FROM dated WHERE report_class IS NOT NULL GROUP BY ALL
