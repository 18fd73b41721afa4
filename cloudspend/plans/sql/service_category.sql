-- Category and row count of each service name, NULL included.
SELECT
  service,
  CASE
    WHEN service IN ('EC2', 'GCE', 'Virtual Machines', 'Lambda', 'Cloud Functions') THEN 'compute'
    WHEN service IN ('S3', 'GCS', 'Blob Storage', 'EBS', 'Cloud Storage') THEN 'storage'
    WHEN service IN ('SageMaker', 'Vertex AI', 'Azure ML') THEN 'ml'
    ELSE 'other'
  END AS service_category,
  count(*) AS usage_records
FROM billing_lines
GROUP BY service
