SELECT
    line_no,
    s[1] AS sessionid, i[2] AS advertisersid, i[3] AS adorderid, i[4] AS adcreativeid,
    i[5] AS adplatformproviderid, s[6] AS sdkversion, s[7] AS adplatformkey, i[8] AS putinmodeltype,
    i[9] AS requestmode, d[10] AS adprice, d[11] AS adppprice, s[12] AS requestdate, s[13] AS ip,
    s[14] AS appid, s[15] AS appname, s[16] AS uuid, s[17] AS device, i[18] AS client,
    s[19] AS osversion, s[20] AS density, i[21] AS pw, i[22] AS ph, s[23] AS "long", s[24] AS lat,
    s[25] AS provincename, s[26] AS cityname, i[27] AS ispid, s[28] AS ispname,
    i[29] AS networkmannerid, s[30] AS networkmannername, i[31] AS iseffective, i[32] AS isbilling,
    i[33] AS adspacetype, s[34] AS adspacetypename, i[35] AS devicetype, i[36] AS processnode,
    i[37] AS apptype, s[38] AS district, i[39] AS paymode, i[40] AS isbid, d[41] AS bidprice,
    d[42] AS winprice, i[43] AS iswin, s[44] AS cur, d[45] AS rate, d[46] AS cnywinprice,
    s[47] AS imei, s[48] AS mac, s[49] AS idfa, s[50] AS openudid, s[51] AS androidid,
    s[52] AS rtbprovince, s[53] AS rtbcity, s[54] AS rtbdistrict, s[55] AS rtbstreet,
    s[56] AS storeurl, s[57] AS realip, i[58] AS isqualityapp, d[59] AS bidfloor, i[60] AS aw,
    i[61] AS ah, s[62] AS imeimd5, s[63] AS macmd5, s[64] AS idfamd5, s[65] AS openudidmd5,
    s[66] AS androididmd5, s[67] AS imeisha1, s[68] AS macsha1, s[69] AS idfasha1,
    s[70] AS openudidsha1, s[71] AS androididsha1, s[72] AS uuidunknow, s[73] AS userid,
    i[74] AS iptype, d[75] AS initbidprice, d[76] AS adpayment, d[77] AS agentrate,
    d[78] AS lomarkrate, d[79] AS adxrate, s[80] AS title, s[81] AS keywords, s[82] AS tagid,
    s[83] AS callbackdate, s[84] AS channelid, i[85] AS mediatype
FROM (
    SELECT
        line_no,
        fields AS s,
        list_transform(fields, lambda text: coalesce($int_of_text, 0)) AS i,
        list_transform(fields, lambda text: coalesce($double_of_text, 0)) AS d
    FROM $split_lines
    WHERE n_fields >= 85
)
