SELECT unnest(['port_scan', 'ddos', 'exfiltration']) AS anomaly_type
