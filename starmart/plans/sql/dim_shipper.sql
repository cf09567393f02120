SELECT shipperid, companyname, phone FROM src_shipper
