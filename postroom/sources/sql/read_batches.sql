SELECT batch_id, pos, run_id, status_code, msg_id, outcome FROM $batch_parts
