SELECT doc_seq, printf('50%08d', doc_seq) AS document_id FROM deliveries
UNION ALL SELECT doc_seq, printf('51%08d', doc_seq) FROM billings
