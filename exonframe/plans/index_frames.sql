-- uses: index_test_frames
SELECT record_key, pos, gene_id, label, indexed_features FROM index_test_frames
