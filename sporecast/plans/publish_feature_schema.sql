-- with: specimen_model
SELECT feature, list_sort(list(value)) AS values FROM domain GROUP BY feature
