-- uses: remote_accesses
SELECT src_ip, dst_ip FROM remote_accesses UNION SELECT dst_ip, src_ip FROM remote_accesses
