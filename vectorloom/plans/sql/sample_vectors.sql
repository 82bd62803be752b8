SELECT row_pos, _id, embedding FROM published_vectors
WHERE ('0x' || substr(md5('42:' || row_pos), 1, 15))::BIGINT < 11529215046068470
