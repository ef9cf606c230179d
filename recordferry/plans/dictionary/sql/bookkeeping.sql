-- The names of the bookkeeping columns.
SELECT unnest(['Create_TS', 'Modify_ID', 'Modify_TS', 'OCCNO', 'RowID', 'PartitionKey', 'SOURCEDELETED',
               'DTS_DTTMSP', 'HASH', 'Distributed_KEY', 'Modification_Count']) AS name
