-- uses: dataset_summary
SELECT * FROM dataset_summary
